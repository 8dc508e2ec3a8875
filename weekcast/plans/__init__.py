"""Composed jobs: each public function of ``jobs`` and ``forecast`` reads the
input tables of a data folder and returns one result DataFrame."""
