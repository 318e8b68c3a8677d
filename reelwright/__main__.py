"""Run with ``python -m reelwright``, or pass this file to ``spark-submit``."""

from reelwright.cli import main

if __name__ == "__main__":
    main()
