"""Reports derived from the marts: repeat buying, retention, segments, funnel, categories, delivery and payments."""
