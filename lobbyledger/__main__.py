from lobbyledger.cli import main

main()
