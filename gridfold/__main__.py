"""Entry point for ``python -m gridfold`` and ``spark-submit``."""

from gridfold.cli import main

if __name__ == "__main__":
    main()
