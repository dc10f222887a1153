SELECT source_id, manual_share, bluetooth_share,
       CASE WHEN bluetooth_share = 1 THEN 'Bluetooth only' WHEN bluetooth_share >= 0.9 THEN 'Mostly Bluetooth'
            WHEN bluetooth_share >= 0.75 THEN 'Heavy Bluetooth' WHEN bluetooth_share >= 0.6 THEN 'Medium Bluetooth'
            WHEN bluetooth_share > 0.5 THEN 'Light Bluetooth' WHEN manual_share = 1 THEN 'Manual only'
            WHEN manual_share >= 0.9 THEN 'Mostly Manual' WHEN manual_share >= 0.75 THEN 'Heavy Manual'
            WHEN manual_share >= 0.6 THEN 'Medium Manual' WHEN manual_share > 0.5 THEN 'Light Manual'
            WHEN manual_share = bluetooth_share THEN 'Equally used' ELSE 'Other' END AS entry_band
FROM {entry_profile}
