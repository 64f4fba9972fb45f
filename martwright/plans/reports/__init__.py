"""The eleven standard sales reports, report publishing, and ad hoc SQL."""
