"""``python -m tablecraft``: the command-line runner (see :mod:`tablecraft.cli`)."""

from tablecraft.cli import main

main()
