"""Run the CLI with ``python -m callmetry`` or by passing this file to ``spark-submit``."""

from callmetry.cli import main

main()
