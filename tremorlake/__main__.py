"""Entry point for `python -m tremorlake` and `spark-submit tremorlake/__main__.py`."""

from tremorlake.cli import main

if __name__ == "__main__":
    main()
