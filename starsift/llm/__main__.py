"""Entry point for ``python -m starsift.llm`` and for ``spark-submit``."""

from starsift.llm.cli import main

if __name__ == "__main__":
    main()
