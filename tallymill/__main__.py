from tallymill.cli import main

main()
