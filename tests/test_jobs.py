"""End-to-end tests that run the jobs through the CLI on small synthetic files."""

from datetime import date

import pytest

from hearthline import cli
from hearthline.jobs.message_intake import discover_labels
from hearthline.jobs.rental_studies import FULL_REPORT, Study
from hearthline.plans import (
    hosts_sql,
    popularity_sql,
    price_models,
    price_models_sql,
    prices_sql,
)
from hearthline.sources.csv_files import write_csv
from hearthline.sources.datasets import load
from tests.data_folders import pack_labels
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_rows,
)

CALENDAR_CSV = """listing_id,date,available,price
1,2024-03-01,t,"$1,250.00"
1,2024-03-01,t,"$1,250.00"
2,2024-02-30,f,N/A
"""
LISTINGS_CSV = """id,listing_url,name,country,license,host_is_superhost,host_response_rate,price,view
1,x,"Two
lines, ""quoted""\",Here,,t,96%,$1,sea
2,y,Plain,Here,,pending,N/A,$2,yard
3,z,Never offered,There,L1,f,50%,$3,sea
"""

REPORT_TABLES = {
    "strong_correlations": price_models_sql.STRONG_CORRELATIONS,
    "monthly_price_by_property_type": prices_sql.MONTHLY_PRICE_BY_PROPERTY_TYPE,
    "monthly_price_by_room_type": prices_sql.MONTHLY_PRICE_BY_ROOM_TYPE,
    "daily_property_types": prices_sql.DAILY_PROPERTY_TYPE_PROFILE,
    "daily_price_by_room_type": prices_sql.DAILY_PRICE_BY_ROOM_TYPE,
    "property_type_shares": prices_sql.PROPERTY_TYPE_SHARE,
    "capacity_profile": prices_sql.CAPACITY_PROFILE,
    "policy_profile": prices_sql.CANCELLATION_PROFILE,
    "review_scores": prices_sql.LISTINGS_BY_REVIEW_SCORE,
    "host_type_shares": hosts_sql.HOST_TYPE_SHARE,
    "monthly_price_by_host_type": hosts_sql.MONTHLY_PRICE_BY_HOST_TYPE,
    "monthly_price_by_property_and_host": hosts_sql.PRICE_BY_PROPERTY_AND_HOST,
    "monthly_booked_by_host_type": hosts_sql.BOOKED_PCT_BY_HOST_TYPE,
    "host_price_summaries": hosts_sql.HOST_PRICE_SUMMARY,
    "host_price_densities": hosts_sql.HOST_PRICE_DENSITY,
    "top_neighbourhoods": popularity_sql.TOP_NEIGHBOURHOODS.replace("<= 10", "<= 21"),
    "ratio_by_property_type": popularity_sql.POPULARITY_BY_PROPERTY_TYPE,
    "ratio_by_room_type": popularity_sql.POPULARITY_BY_ROOM_TYPE,
    "ratio_by_response_rate": popularity_sql.POPULARITY_BY_RESPONSE_RATE,
    "ratio_by_capacity": popularity_sql.POPULARITY_BY_CAPACITY,
    "ratio_by_policy": popularity_sql.POPULARITY_BY_POLICY,
    "minimum_stay_points": popularity_sql.MIN_NIGHTS_POINTS,
    "minimum_stay_profile": popularity_sql.MIN_NIGHTS_PROFILE,
}


def run(job: str, work_dir, *options: str, **files: str) -> None:
    for name, content in files.items():
        (work_dir / f"{name}.csv").write_text(content)
    cli.main(
        [
            job,
            *(f"{work_dir}/{name}.csv" for name in files),
            f"{work_dir}/out",
            *options,
        ]
    )


@pytest.fixture(scope="module")
def rental_files(spark, tiny_dir, tmp_path_factory) -> list[str]:
    csv_dir = tmp_path_factory.mktemp("rental_files")
    for table in ("calendar", "listings"):
        write_csv(load(spark, tiny_dir, table), f"{csv_dir}/{table}")
    return [f"{csv_dir}/calendar", f"{csv_dir}/listings"]


def test_listing_days_job_prunes_columns_based_on_data_profile(spark, tmp_path):
    for _ in range(2):
        run("listing-days", tmp_path, calendar=CALENDAR_CSV, listings=LISTINGS_CSV)
    output_df = spark.read.parquet(f"{tmp_path}/out/listing_days")
    assert output_df.columns == [
        "listing_id",
        "date",
        "available",
        "price",
        "id",
        "host_is_superhost",
        "host_response_rate",
        "view",
        "year",
        "month",
    ]
    free_row = (
        1,
        date(2024, 3, 1),
        "free",
        1250.0,
        1,
        "superhost",
        0.96,
        "sea",
        2024,
        3,
    )
    booked_row = (2, None, "booked", None, 2, "pending", None, "yard", None, None)
    assert_same_rows(output_df, [free_row, free_row, booked_row])
    missing_values_df = spark.read.parquet(f"{tmp_path}/out/missing_values").where(
        "missing_rows > 0"
    )
    assert_same_rows(
        missing_values_df.select("column_name", "missing_rows"),
        [("price", 1), ("license", 2), ("host_response_rate", 1)],
    )


def test_missing_price_column_error_names_file_and_column(spark, tmp_path):
    with pytest.raises(
        ValueError, match=r"calendar.csv lacks the column\(s\) \['price'\]"
    ):
        run(
            "listing-days",
            tmp_path,
            calendar="listing_id,date,available\n",
            listings=LISTINGS_CSV,
        )


def test_full_report_writes_every_table(spark, tiny_dir, rental_files, tmp_path):
    (tmp_path / "capacity_profile").mkdir()
    (tmp_path / "capacity_profile" / "part-0.parquet").write_text(
        "left by a stopped run"
    )
    cli.main(["rental-report", *rental_files, str(tmp_path)])
    for name, statement in REPORT_TABLES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), statement, tiny_dir
        )
    coefficients = spark.read.parquet(f"{tmp_path}/origin_coefficients").drop(
        "ci_low", "ci_high"
    )
    assert_same_rows(
        coefficients,
        collect_rows(price_models.price_regression_no_intercept(spark, tiny_dir)),
    )


def test_full_report_scans_unaggregated_calendar_twice_and_joins_it_once(
    spark, rental_files, tmp_path, monkeypatch, no_broadcast
):
    plans, original_write = [], type(spark.range(0)).write

    def capture_plan_on_write(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(capture_plan_on_write))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        study = Study.of_files(spark, *rental_files, str(tmp_path))
        plans += [get_physical_plan(build(study)) for build in FULL_REPORT.values()]
    (calendar_dir,) = {
        path.split("/")[-3] for path in study.inputs.calendar.inputFiles()
    }
    assert sorted("Join" in plan for plan in plans if calendar_dir in plan) == [
        False,
        True,
    ]


def test_strict_jobs_fail_before_writing_output(spark, tmp_path):
    calendar = f"{CALENDAR_CSV}1,2024-03-02,t,ten\n"
    with pytest.raises(ValueError, match="bad value 'ten' in column price"):
        run(
            "listing-days",
            tmp_path,
            "--strict",
            calendar=calendar,
            listings=LISTINGS_CSV,
        )
    files = {
        "messages": "id,message\n1,x\n",
        "categories": "id,categories\n1,a-1\n2,a-0;b-1\n",
    }
    with pytest.raises(ValueError, match="label 2 of id 1 is missing"):
        run("discover-labels", tmp_path, "--strict", **files)
    assert not (tmp_path / "out").exists()


def test_labels_are_discovered_from_longest_categories_string(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        "id,message,original,genre\n1,x,,\n3,y,,\n4,ragged\n"
    )
    categories = "id,categories\n2,p-0;q-2;r-1;\n1,id-1;ID-x\n1,id-1;ID-y\n0,NA\n"
    (tmp_path / "c.csv").write_text(categories)
    paths = [f"{tmp_path}/{name}" for name in ("m.csv", "c.csv", "out")]
    report = discover_labels(spark, *paths, quarantine=f"{tmp_path}/aside")
    expected = [
        (1, "id", 4, 2, 1, 0),
        (2, "ID", 4, 3, 1, 1),
        (3, "label_3", 4, 3, 1, 0),
        (4, "label_4", 4, 4, 0, 0),
    ]
    assert_same_rows(report, expected)
    output_df = spark.read.parquet(f"{tmp_path}/out/messages")
    assert output_df.columns[4:] == ["id_2", "ID_3", "label_3", "label_4"]
    assert spark.read.parquet(f"{tmp_path}/aside/ragged_message_records").count() == 1


def test_price_study_accepts_one_hot_columns_as_predictors(
    spark, rental_files, tmp_path
):
    predictors = [
        "accommodates",
        "room_type_Entire home/apt",
        "host_is_superhost_superhost",
    ]
    cli.main(["price-study", *rental_files, str(tmp_path), "--predictors", *predictors])
    coefficients = spark.read.parquet(f"{tmp_path}/coefficients").dropna()
    assert [row.term for row in coefficients.collect()] == [*predictors, "const"]


def test_message_table_job_full_outer_joins_and_deduplicates(spark, tmp_path):
    messages = 'id,message,original,genre\n1," two\nlines ",NA,sms\n1," two\nlines ",,sms\n2,x,,\n'
    categories = f"id,categories\n1,{pack_labels({0: '2'})}\n1,{pack_labels({0: '12'})}\n0,ID-1;a-x;A-1\n"
    run("message-table", tmp_path, messages=messages, categories=categories)
    output_df = spark.read.parquet(f"{tmp_path}/out/messages")
    assert output_df.columns[4:9] == ["ID_2", "a", "A_2", "label_4", "label_5"]
    expected = [
        (0, None, None, None, 1, None, 1, *[None] * 33),
        (1, " two\nlines ", None, "sms", 2, *[0] * 35),
        (2, "x", None, None, *[None] * 36),
    ]
    assert_same_rows(output_df, expected)


@pytest.mark.parametrize("arguments", [["a", "b"], ["a", "b", "c", "d"]])
def test_message_table_job_requires_exactly_three_paths(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["message-table", *arguments])
    assert "usage:" in capsys.readouterr().err


def test_query_command_runs_query_by_name(spark, tiny_dir, tmp_path):
    cli.main(["query", "hosts.monthly_price_by_host_type", tiny_dir, str(tmp_path)])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result, hosts_sql.MONTHLY_PRICE_BY_HOST_TYPE, tiny_dir)
    assert (
        "superhost"
        in spark.read.parquet(f"{tmp_path}/monthly_host_type_mean_price").columns
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "hosts.no_such_query", tiny_dir, str(tmp_path)])
