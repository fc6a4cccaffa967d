"""Entry point for `python -m tillworks.llm` and for `spark-submit`."""

from tillworks.llm.cli import main

if __name__ == "__main__":
    main()
