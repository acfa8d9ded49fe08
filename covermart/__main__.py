"""CLI entry point for ``python -m covermart`` and ``spark-submit``."""

from covermart.cli import main

if __name__ == "__main__":
    main()
