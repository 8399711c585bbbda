"""CLI entry point for `python -m studymart.llm`."""

from studymart.llm.cli import main

if __name__ == "__main__":
    main()
