"""Column functions for delivered text.

They are made of built-in functions only, so all work stays in the JVM. No input makes them fail,
and none depends on the session's time zone or ANSI mode.
"""
