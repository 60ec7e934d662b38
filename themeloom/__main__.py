"""Entry point for `python -m themeloom` and `spark-submit`."""

from themeloom.cli import main

if __name__ == "__main__":
    main()
