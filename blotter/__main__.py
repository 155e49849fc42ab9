from blotter.cli import main

main()
