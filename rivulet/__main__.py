from rivulet.cli import main

main()
