"""CLI entry point: run `python -m reelbridge`, or pass this file to `spark-submit`."""

from reelbridge.cli import main

if __name__ == "__main__":
    main()
