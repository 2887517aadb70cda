TIMESTAMPTZ '2025-08-02 01:00:00+00'
