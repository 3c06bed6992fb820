from waferline.cli import main

raise SystemExit(main())
