"""Command-line interface: `python -m starmart.llm <job> --source <folder> [options]`."""

from starmart.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
