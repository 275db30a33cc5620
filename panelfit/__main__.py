from panelfit.cli import main

main()
