"""Sources and sinks: table folders, the layered lake, forecast requests and bodies."""
