"""Data sketches and samples for approximate queries over call logs."""
