"""``python -m portada JOB ...``: the same jobs as :mod:`portada.cli`."""

from portada.cli import main

main()
