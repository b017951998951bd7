from sparkmon.cli import main

raise SystemExit(main())
