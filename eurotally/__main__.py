"""Command-line entry point."""

from eurotally.cli import main

if __name__ == "__main__":
    main()
