WITH events AS ($decoded_messages) FROM ($global_window_kpis)
