from sensorlake.cli import main

main()
