"""The entry point for `python -m panewright` and the script to hand to `spark-submit`."""

from panewright.cli import main

if __name__ == "__main__":
    main()
