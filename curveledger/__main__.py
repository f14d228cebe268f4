"""Entry point for ``python -m curveledger`` and ``spark-submit``."""

from curveledger.cli import main

raise SystemExit(main())
