"""Entry point for ``python -m loadlens.llm``; can also be passed to ``spark-submit``."""

from loadlens.cli import main
from loadlens.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs)
