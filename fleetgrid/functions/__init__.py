"""Column functions: hexagon cells, vehicle ids, delays and trip keys."""
