"""Entry point for ``python -m newsloom`` and for spark-submit."""

from newsloom.cli import main

if __name__ == "__main__":
    main()
