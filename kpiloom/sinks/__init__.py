"""Writers for published results."""

__all__ = [
           ]
