"""Entry point for ``python -m trendlake`` and ``spark-submit``."""

from trendlake.cli import main

if __name__ == "__main__":
    main()
