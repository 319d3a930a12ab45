"""Parameters of the standard dashboard run.

``AS_OF`` is the first day of the current, partial month: months before it
are complete. ``FOCUS`` is the category the dashboard singles out.
"""

AS_OF = "2026-06-01"
FOCUS = "FMCG"
