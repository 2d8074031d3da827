"""DataFrame operators: decoding, feed splitting, journeys, ticks, quality checks, sketches."""
