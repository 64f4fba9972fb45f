"""Full load: normalize a wide export into six validated, stored tables."""
