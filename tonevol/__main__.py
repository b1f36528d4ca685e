"""Entry point for ``python -m tonevol`` and ``spark-submit``."""

from tonevol.cli import main

if __name__ == "__main__":
    main()
