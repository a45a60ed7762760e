"""CLI entry point. Run `python -m dewline`, or pass this file to spark-submit."""

from dewline.cli import main

if __name__ == "__main__":
    main()
