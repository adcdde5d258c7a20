from kerbflow.cli import main

raise SystemExit(main())
