"""Run a job with ``python -m tallywell``, or pass this file to ``spark-submit``."""

from tallywell.cli import main

if __name__ == "__main__":
    main()
