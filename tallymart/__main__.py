from tallymart.cli import main

main()
