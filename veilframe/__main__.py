"""Command-line entry point."""

from veilframe.cli import main

if __name__ == "__main__":
    main()
