"""Notice templates used to train the licence classifier and confirm its predictions.

In a notice, square brackets enclose the keywords that a paragraph must contain to be confirmed.
"""

UNKNOWN_LICENSE = "unknown"
PROPRIETARY = "proprietary"
ALL_RIGHTS_RESERVED = "All rights reserved."

# The names under which each family is cited.
FAMILY_ALIASES = {
    "MIT": ("MIT", "Expat"),
    "Apache": ("Apache", "Apache 2.0", "Apache Software"),
    "BSD": ("BSD", "BSD 2-Clause", "BSD 3-Clause"),
    "ISC": ("ISC",),
    "GPL": ("GPL", "GNU GPL", "GPL 2", "GPL 3", "GNU General Public"),
    "LGPL": (
        "LGPL",
        "GNU LGPL",
        "GNU Lesser General Public",
        "GNU Library General Public",
    ),
    "AGPL": ("AGPL", "GNU AGPL", "GNU Affero General Public"),
    "MPL": ("MPL", "MPL 2.0", "Mozilla Public"),
    "EPL": ("EPL", "Eclipse Public"),
    "CC-BY": ("CC BY", "CC BY 4.0", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Unlicense"),
}

# Common citation formats. The placeholder takes a family alias.
CITATION_TEMPLATES = (
    "{} License",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {} 4.0",
    "Licensed under the {} License, Version 2.0",
    "This work is licensed under a {} 4.0 International License",
    "Released under the terms of the {} License, version 3 or later",
    "Text is available under {}",
)

# Characteristic sentences of the published licence texts and their standard headers.
LICENSE_EXCERPTS = (
    (
        "MIT",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "Apache",
        "Licensed to the [Apache Software Foundation] (ASF) under one or more contributor license "
        "agreements",
    ),
    (
        "BSD",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or "
        "without fee] is hereby granted",
    ),
    *(
        (
            family,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the [{name} Public License] as published by the Free Software Foundation",
        )
        for family, name in (
            ("GPL", "GNU General"),
            ("LGPL", "GNU Lesser General"),
            ("AGPL", "GNU Affero General"),
        )
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    (
        "public-domain",
        "This is free and unencumbered software [released into the public domain]",
    ),
    ("public-domain", "[Dedicated to the public domain]"),
    (PROPRIETARY, f"[{ALL_RIGHTS_RESERVED}]"),
    (PROPRIETARY, f"Copyright (c) 2020 the authors. [{ALL_RIGHTS_RESERVED}]"),
    (
        PROPRIETARY,
        "No part of this work may be reproduced [without prior written permission]",
    ),
)

NOTICES = (
    *(
        (family, template.format(f"[{alias}]"))
        for family, aliases in FAMILY_ALIASES.items()
        for alias in aliases
        for template in CITATION_TEMPLATES
    ),
    *LICENSE_EXCERPTS,
)

# Negative examples. None grants a licence, but most share vocabulary with real notices.
HARD_NEGATIVES = (
    "She studied at MIT and got her pilot license in the same year.",
    "The Apache helicopter is built under contract in this country.",
    "You need a license to drive, and it is a right that can be taken away.",
    "Human rights are not reserved for the few, but belong to all of us.",
    "The seats under the stage are reserved by permission of the owner.",
    "The general public was told that the work is to be released in version 3.",
    "Send a copy by mail and cc the licensed dealer with the terms of the sale.",
    "Die Lizenz kommt mit der Post, sagt der licensed Partner.",
    "The eclipse was seen by a large public from under the trees of the commons.",
    "This program runs on BSD and GNU systems, and its source is available on request.",
    "It was a creative use of the software, for which attribution is due to a friend.",
    "See the file that came with this distribution for more information.",
    "The domain is open to the public, as are the library and the park.",
    "Copyright (c) 2020 the authors and contributors.",
)
