"""Approximate aggregations using mergeable, bounded-size sketches where exact ones are costly."""
