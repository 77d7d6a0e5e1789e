"""Entry point for ``python -m loadlens``; can also be passed to ``spark-submit``."""

from loadlens.cli import main

if __name__ == "__main__":
    main()
