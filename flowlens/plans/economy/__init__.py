"""Tourism economics: GDP versus arrivals at national and state level, and tourism sector metrics."""
