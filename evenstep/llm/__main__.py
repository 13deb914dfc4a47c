"""Entry point for ``python -m evenstep.llm`` and ``spark-submit``."""

from evenstep.llm.cli import main

if __name__ == "__main__":
    main()
