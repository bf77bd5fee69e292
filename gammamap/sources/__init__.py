"""Sources and sinks: stored tables, raw CSV uploads, text lines, raster tiles, stores."""
