"""Entry point for ``python -m canvass`` and for ``spark-submit``."""

from canvass.cli import main

if __name__ == "__main__":
    main()
