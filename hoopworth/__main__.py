"""Entry point for ``python -m hoopworth`` and ``spark-submit``."""

from hoopworth.cli import main

if __name__ == "__main__":
    main()
