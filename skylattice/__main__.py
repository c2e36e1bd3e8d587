"""Entry point for ``python -m skylattice`` and ``spark-submit``."""

from skylattice.cli import main

if __name__ == "__main__":
    main()
