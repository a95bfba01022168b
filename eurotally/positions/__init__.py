"""Position tracking over time: stock lots, derivative round trips, option strategies and cash."""
