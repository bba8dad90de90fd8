"""Runnable jobs. Every public function takes a session and the folder holding the
snapshot tables, plus keyword parameters with the feeds' defaults, and returns a lazy
DataFrame."""
