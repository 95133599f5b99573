"""Fixtures for the corpus tests: the shared session and the test-data folders."""

from support import *
