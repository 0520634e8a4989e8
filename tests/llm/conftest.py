"""Shared data directory fixtures for the corpus tests."""

import pytest
