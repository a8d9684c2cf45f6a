"""Entry point for ``python -m siftwell.llm`` and ``spark-submit``."""

from siftwell.llm.cli import main

if __name__ == "__main__":
    main()
