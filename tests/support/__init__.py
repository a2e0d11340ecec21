"""Test helpers: assertions, reference implementations and test data builders."""
