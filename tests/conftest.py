"""Fixtures for the library tests, defined in ``support``."""

from support import *
