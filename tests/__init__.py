"""Test suite for stockwire."""

import pytest

pytest.register_assert_rewrite("tests.support")
