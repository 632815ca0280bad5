from spendsift.cli import main

main()
