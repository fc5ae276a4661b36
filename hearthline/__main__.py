"""Run a job from the command line: ``python -m hearthline <job> --help``."""

from hearthline.cli import main

if __name__ == "__main__":
    main()
