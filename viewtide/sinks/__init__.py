"""Writers for delimited exports, explicitly named files, and tables updated in place or by appending."""
