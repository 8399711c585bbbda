"""CLI entry point for `python -m studymart` and `spark-submit studymart/__main__.py`."""

from studymart.cli import main

if __name__ == "__main__":
    main()
