from tablecontext.cli import main

main()
