"""Entry point for `python -m counterfoil`."""

from counterfoil.cli import main

main()
